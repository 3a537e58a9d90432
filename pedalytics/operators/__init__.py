"""DataFrame-to-DataFrame operators.  None of them reads the clock: a
reference time is always an ``as_of`` argument."""
