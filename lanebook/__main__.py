from lanebook.cli import main

raise SystemExit(main())
