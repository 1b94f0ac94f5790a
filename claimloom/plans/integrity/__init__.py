"""Payment integrity checks that detect improper billing."""
