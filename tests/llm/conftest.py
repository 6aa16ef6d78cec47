from hypothesis import settings

# Generate deterministic examples, and disable the deadline because Spark may be competing for the same cores.
settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")
