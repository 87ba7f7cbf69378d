"""Column expressions: hash keys, digests, money and anomaly rules."""

from txnvault.functions.hashing import hash_key, hashdiff, null_safe_hash_key, plain_number_text
from txnvault.functions.money import amount_measures, cents, mean_amount, money_sum

__all__ = [
    "amount_measures",
    "cents",
    "hash_key",
    "hashdiff",
    "mean_amount",
    "money_sum",
    "null_safe_hash_key",
    "plain_number_text",
]
