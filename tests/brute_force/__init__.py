"""Single-machine reference implementations used to verify job results. They share no code with the library.

Each is named after its job, takes an ``InMemoryTables`` and returns the expected rows as tuples.
"""
