"""Jobs of the clinical analytics flow: silver cleaning, marts, profiles, checks, I/O."""
