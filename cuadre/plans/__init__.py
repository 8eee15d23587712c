"""Plans compose operators into named steps and decide which intermediate results to materialize."""
