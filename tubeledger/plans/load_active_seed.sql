-- Handle and name of active seed rows.
select handle, name from creator_seed where active
