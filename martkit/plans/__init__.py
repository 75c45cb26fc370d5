"""The models of both domains as functions from DataFrames to DataFrames (``rentals``,
``offers``, ``buybox_model``, ``starter``)."""
