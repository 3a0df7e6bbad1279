"""DataFrame plans for core ledger concepts: holdings, balances, prices, entries and exits.

Reports, analyses and streams build on these plans, so each business rule is defined once.
"""
