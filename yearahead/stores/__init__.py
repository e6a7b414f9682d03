"""Result tables that are updated incrementally as new, late and revised records arrive.

Each store has an idempotent ``apply`` that takes one input batch and recomputes only the affected
rows. The same code therefore serves scheduled refreshes and streaming micro-batches, and both are
safe to retry after a failure.
"""
