"""Statistics of one document: sizes, repetition and the make-up of its characters."""

from __future__ import annotations

import numpy as np

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b"!?.,;:'\"()-"
SPACE = b" \t\n\r\x0b\x0c"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words", "chars_per_word", "symbols_per_word", "duplicate_line_share",
    "repeated_word_share", "distinct_word_share", "upper_share", "digit_share",
    "marks_per_word", "words_per_line", "one_letter_share",
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    codes = dict.fromkeys(words)
    distinct = len(codes)
    codes = dict(zip(codes, range(distinct)))
    ids = np.fromiter(map(codes.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * distinct + ids[1:]
    if distinct > 2_000_000:  # keeps the product below within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + ids[2:]
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(n - 2, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= twice
    return int(covered.sum())


def document_statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(counts, features) of UTF-8 texts: one row each, columns ``COUNTS`` and ``FEATURES``.

    Shares and ratios of an empty text are 0.
    """
    counts = np.zeros((len(texts), len(COUNTS)), np.int64)
    features = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        words = text.split()
        n = len(words)
        if not n:
            continue
        solid = text.translate(None, SPACE)
        chars = len(solid.decode("utf-8", "replace"))
        symbols = len(solid) - len(solid.translate(None, SYMBOLS))
        lines = [x for x in text.split(b"\n") if x and not x.isspace()]
        repeats = len(lines) - len(set(lines))
        again = repeated_words(words)
        counts[i] = n, chars, symbols, repeats, again
        features[i] = (
            np.log(n), chars / n, symbols / n, repeats / len(lines), again / n,
            len(set(words)) / n,
            (len(solid) - len(solid.translate(None, UPPER))) / chars,
            (len(solid) - len(solid.translate(None, DIGITS))) / chars,
            (len(solid) - len(solid.translate(None, MARKS))) / n,
            n / len(lines),
            sum(map((1).__eq__, map(len, words))) / n,
        )
    return counts, features
