"""Reports on conversion, partners, revenue, demand and marketing channels."""
