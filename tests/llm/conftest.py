from hypothesis import settings

# Disable the deadline because Spark's background threads make per-example run times unpredictable.
settings.register_profile("beside_spark", deadline=None)
settings.load_profile("beside_spark")
