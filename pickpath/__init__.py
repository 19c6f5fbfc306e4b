"""Order-fulfilment and stock-reconciliation jobs on Spark.

The package turns ERP report exports into typed tables, reconciles open
delivery lines against planning master data, warehouse stock and past goods
movements, chooses a supplying storage location and bin for each line, and
emits the stock-transfer, goods-issue, purchasing and kanban documents as
tables.  Every operator is a function from DataFrames to a DataFrame.
"""

__all__ = ["Rules", "DEFAULT_RULES"]

from pickpath.rules import DEFAULT_RULES, Rules
