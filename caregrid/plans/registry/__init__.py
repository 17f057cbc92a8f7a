"""Raw registry data: landed API response pages and monthly bulk deliveries."""
