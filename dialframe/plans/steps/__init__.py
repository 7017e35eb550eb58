"""Individual job steps, each run in isolation over full tables to inspect intermediate results."""
