"""Sales, inventory, customer, shipping and staff analytics on accepted rows."""
