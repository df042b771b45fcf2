"""Reports on orders, revenue, products, deliveries and buyers.

Unless documented otherwise, functions expect a single batch of each table to avoid double counting.
"""
