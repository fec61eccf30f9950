"""Jobs that incrementally load new downloads into stored tables.

Each job writes its target table to ``output_dir`` and never modifies the input. The first run
initializes the target from the input table of the same name; later runs update the existing target.
"""
