"""The warehouse's declared data checks over the built models."""
