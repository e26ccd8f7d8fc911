"""Models trained on order data: late delivery risk, revenue forecasting and customer segmentation."""
