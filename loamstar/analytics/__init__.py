"""Reports on gardeners, their watering and the plant catalogue."""
