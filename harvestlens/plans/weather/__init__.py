"""Weather jobs for landed response pages, the station feed and the yearly country table."""
