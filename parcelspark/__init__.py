"""parcelspark: planning-permit synchronisation and cadastral parcel overlay as Spark DataFrame jobs."""

__version__ = "0.1.0"
