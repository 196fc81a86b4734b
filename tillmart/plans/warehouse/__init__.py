"""Jobs that keep the warehouse's dimension and fact tables consistent."""
