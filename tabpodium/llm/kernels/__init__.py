"""The numpy routines that run inside tasks, each on one bounded batch or shard."""
