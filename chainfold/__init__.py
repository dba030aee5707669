"""chainfold: Spark-native batch and streaming analytics over Ethereum ledger exports.

Readers type the exporter's text fields into exact columns (``chainfold.sources``),
operators join and flatten them (``chainfold.operators``), the answers are lazy
DataFrame functions (``chainfold.plans``) and ``chainfold.streaming`` maintains the
monthly answers while rows land. Every step is a built-in Spark expression planned by
Catalyst; nothing is collected to the driver.
"""

__version__ = "0.4.0"
