"""Product catalog and review analytics on Apache Spark."""

from rankshelf.session import build_session
from rankshelf.sources.catalog import Catalog

__all__ = ["Catalog", "build_session"]
__version__ = "0.1.0"
