"""Savings calculators that operate on DataFrames of plans.

Each calculator takes the plans and the wallet rates (`realyield.analysis.trailing.trailing_rate`). Interest
compounds monthly at one twelfth of the annual rate, and payments are made at the end of each month. Monthly
balances are computed in closed form, so rows are independent of each other.
"""
