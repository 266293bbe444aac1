"""Operators that turn raw web text into training data, each a ``DataFrame -> DataFrame`` function."""
