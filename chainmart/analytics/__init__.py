"""Business reports built on the data models.

Each report consists of a DataFrame transformation and an entry point that takes ``(spark, location)``. `location` is
either a directory of raw extracts or the output of a build, which avoids staging the extracts again.
"""
