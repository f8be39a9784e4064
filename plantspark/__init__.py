"""Manufacturing operations analytics on Apache Spark."""

from plantspark.config import DEFAULT_CONFIG, PlantConfig
from plantspark.session import build_session

__all__ = ["DEFAULT_CONFIG", "PlantConfig", "build_session"]
