"""Inventory, sales and replenishment analytics for a spare-parts shop, on Spark."""
