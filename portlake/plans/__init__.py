"""Reports over the facts, sinks, and the end-to-end jobs that land, build, store and load them."""
