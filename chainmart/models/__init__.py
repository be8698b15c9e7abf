"""The 27 models: staging cleans one source each, dimensions describe entities, operational models combine them."""
