"""DataFrame -> DataFrame operators. They work on batch and streaming frames alike,
except where a docstring says otherwise."""
