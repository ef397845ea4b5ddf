"""A lakehouse for metered-usage and billing data on stock Apache Spark."""

from meterlake.session import get_session
from meterlake.sources.lakehouse import Lakehouse

__all__ = ["Lakehouse", "get_session"]
