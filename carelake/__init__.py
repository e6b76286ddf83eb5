"""carelake: clinical records to trustworthy analytics tables, on Spark.

The library lands raw clinic extracts (patients, doctors, appointments,
prescriptions, billing), cleans them into typed silver tables while auditing
every rejected row, builds revenue / utilisation / demographic marts, profiles
distributions, reconciles marts against detail and exports them for BI tools.

Every step is a DataFrame transformation; storage steps write Parquet layers
under a warehouse root that the caller chooses.
"""

__version__ = "0.3.0"
