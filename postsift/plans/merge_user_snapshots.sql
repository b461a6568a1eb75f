-- The merged dimension equals the users of all flat-run rows at once.
{{USERS}}
