"""Wallet payments: the keyed table, its change feed and history, settlement and extracts.

A transaction is rewritten whenever its status changes. Writes arrive in numbered batches, and
each batch is committed as one version of the payment table.
"""

from millrace.plans.wallet.delivery import external_store_write
from millrace.plans.wallet.extract import incremental_extract
from millrace.plans.wallet.ledger import (
    wallet_change_feed,
    wallet_table_history,
    wallet_time_travel,
    wallet_transactions_upsert,
)
from millrace.plans.wallet.settlement import settled_transactions_daily

__all__ = [
    "external_store_write",
    "incremental_extract",
    "settled_transactions_daily",
    "wallet_change_feed",
    "wallet_table_history",
    "wallet_time_travel",
    "wallet_transactions_upsert",
]
