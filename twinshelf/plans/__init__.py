"""End-to-end batch jobs. Each job chains operators and publishes its output to a folder."""
