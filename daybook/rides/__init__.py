"""Transformations of ride bookings and passenger registrations."""
