"""Models trained on contacts, survey answers and table growth history."""
