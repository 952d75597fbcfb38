"""The package version. It is part of every build stamp, so a new release rebuilds tables written by older ones."""

__version__ = "0.1.0"
