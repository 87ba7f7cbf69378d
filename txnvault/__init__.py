"""Payment feed to Data Vault to marts, as composable Spark DataFrame functions."""

__version__ = "0.1.0"
