"""Models trained on storefront orders: refund risk, customer segmentation, recommendations and demand forecasting."""
