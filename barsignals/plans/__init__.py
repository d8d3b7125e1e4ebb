"""Multi-step jobs run by a scheduler: warehouse setup, the hourly cycle and monthly maintenance."""
