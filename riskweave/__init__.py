"""Spark jobs for account risk scoring from app-operation and payment logs.

All tables use ``uid`` for the account id and ``tag`` for the risk label (1 risky, 0 normal).
"""

__version__ = "0.1.0"
