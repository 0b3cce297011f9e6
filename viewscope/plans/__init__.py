"""The audience model: raw tables -> cleaned tables -> per-user metrics -> marts."""
