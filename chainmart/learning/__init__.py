"""Machine learning on warehouse data: demand forecasting, delivery risk and marketing attribution."""
