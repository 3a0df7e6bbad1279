"""Analytics for holdings, unit holders, cash flows, savings plans and account performance."""
