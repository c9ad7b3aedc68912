"""Prepare, train, evaluate and monitor a binary classifier on tables of any size, with Spark."""

from tallywatch.roles import Roles
from tallywatch.settings import Settings, load_settings

__all__ = ["Roles", "Settings", "load_settings"]
__version__ = "0.1.0"
