"""Jobs: each function reads the stored tables under ``data_dir``, composes
the operators and returns the result as a DataFrame (lazily; the caller
triggers execution).  Jobs that maintain tables also write them under a
``warehouse`` folder."""
