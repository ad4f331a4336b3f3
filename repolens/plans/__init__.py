"""Stage plans: extract, transform and load, full refresh and restart."""
