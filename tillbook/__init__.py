"""Retail analytics on Spark.

Loads a twelve-table retail model (stores, customers, products, orders, payments,
refunds, stock and campaigns), checks it against its declared integrity rules and
computes business indicators as DataFrame jobs with exact decimal arithmetic.
"""
