"""Sessions and daily activity of devices and users."""
