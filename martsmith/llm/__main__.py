from martsmith import cli
from martsmith.llm import jobs

cli.main(jobs=cli.jobs_in(jobs))
