"""The four standard reports: sales and stock, by category and by product."""
