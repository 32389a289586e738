"""DataFrame -> DataFrame operators. They chain with ``DataFrame.transform``."""
