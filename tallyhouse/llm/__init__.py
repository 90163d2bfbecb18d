"""Operators that prepare a text corpus for training language models. README.md in this folder lists them."""
