"""Geocode addresses using a response log, a web service, a cache or a town lookup table."""
