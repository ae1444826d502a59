"""Market reports on the clean table. Unless noted otherwise, they use the current version of each quote."""
