"""Operators that prepare text for training language models. The rest of the library does not depend on them."""
