"""Column-level helpers and rule tables shared by every job."""
