"""Order, loyalty and delivery analytics on PySpark."""

__version__ = "0.1.0"
