"""adlens: marketing analytics on Spark.

Normalises daily reports from four ad platforms and web analytics into one schema, converts
money to a reporting currency at daily rates, and builds campaign, channel, event and item
marts with a metric layer and data-quality checks. Every operator is a DataFrame -> DataFrame
function built from Spark's own expressions, so Catalyst plans the whole chain as one query.
"""

from adlens.config import Config

__all__ = ["Config"]
__version__ = "0.1.0"
