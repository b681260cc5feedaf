"""Plans that write: table creation, loads, rebuilds and resumable imports."""
