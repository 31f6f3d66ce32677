"""Spark analytics for subscription and retail businesses."""

from brewledger.functions.dates import Period
from brewledger.session import build_session
from brewledger.settings import Settings

__version__ = "0.3.0"
__all__ = ["Period", "Settings", "build_session"]
